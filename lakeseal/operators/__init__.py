"""DataFrame transformations used to build plans, jobs and reports."""
