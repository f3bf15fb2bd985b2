"""Jobs that read and write the lakehouse. All are idempotent, so reruns do not create duplicates."""
