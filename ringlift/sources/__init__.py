"""Read campaign tables and text files, and publish results."""
