"""Reading and writing the layers: raw objects, tables and the catalog."""
