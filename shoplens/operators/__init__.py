"""DataFrame-to-DataFrame operators, composed by the reports and pipelines."""
