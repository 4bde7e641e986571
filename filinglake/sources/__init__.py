"""Where data comes from: lake tables, object stores and the paged reply source."""
