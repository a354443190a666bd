"""DataFrame-to-DataFrame operators; every one handles all games in one plan."""
