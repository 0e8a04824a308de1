"""Reading the landed tables, delimited feed lines and document collections, and the text sinks."""
