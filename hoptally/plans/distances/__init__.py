"""Jobs that apply batches of row-level changes to the keyed distance table."""
