"""Decision runs: stages wired into one lazy plan, and the named jobs over them."""
