"""Output sinks: versioned output directories, incrementally updated tables and individual documents."""
