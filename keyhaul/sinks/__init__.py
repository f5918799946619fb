"""Writing tables: appends, new versions, declared tables and text lines."""
