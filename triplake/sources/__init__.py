"""Storage layout, readers and writers for each layer. Paths can be any Hadoop URI."""
