"""DataFrame -> DataFrame operators: Bronze, quality, versions, Gold, audits and checks."""
