"""DataFrame operators over a validated catalog and its action logs."""
