"""Reports, audits and network metrics, implemented as DataFrame transformations."""
