"""DataFrame operators: cleaning, checks, roll-ups, rankings, series and revisions."""
