"""The ten standard reports, with utilities to list, run, preview and export them."""
