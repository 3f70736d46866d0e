"""Read-only reports on the feed and on the consolidated orders."""
