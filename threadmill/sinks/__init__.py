"""Writers for stored tables, exports, reports, the error log and the run manifest."""
