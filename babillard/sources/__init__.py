"""Reading and writing the forum's tables, feed and pages."""
