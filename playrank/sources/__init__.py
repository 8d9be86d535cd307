"""Storage layer: table definitions, scratch space, versioned tables and resumable stages."""
