"""Multi-step jobs that build or update a warehouse and publish the result atomically."""
