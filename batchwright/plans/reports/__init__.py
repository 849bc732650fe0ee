"""Reports on the current state of companies, campaigns and revenue opportunities."""
