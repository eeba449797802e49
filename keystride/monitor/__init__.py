"""Reports and audits over the job registry, the iteration log and the task queue."""
