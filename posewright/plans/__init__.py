"""Job pipelines that combine operators with their inputs, outputs and reports."""
