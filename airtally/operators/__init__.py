"""DataFrame-to-DataFrame operators. None collects data to the driver; each works on
batch input and, where noted, on streaming input alike."""
