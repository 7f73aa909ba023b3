"""Data quality checks on the sources and audits of the rows the build keeps, reassigns and drops."""
