"""Health checks for pipeline runs, the warehouse and the object store."""
