"""Registry jobs: each builds one result DataFrame from registry tables."""
