"""Tables persisted across nightly batches: incremental loads, merged versions and run history."""
