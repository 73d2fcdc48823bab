"""Reading raw tables, the batch loader and result export."""
