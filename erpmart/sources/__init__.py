"""Raw ERP tables: declared schemas, readers and the landing job."""
