"""Quality reports on data that loads drop or mask, and on the health of pipeline runs."""
