"""The library's test suite. All names, barcodes and texts in it are synthetic."""
