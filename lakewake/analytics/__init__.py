"""Reports and models over the shop events in the lake."""
