"""Data I/O: CSV, gzip and ZIP readers, the Parquet lake, manifests and storage audits."""
