"""DataFrame-to-DataFrame operators: reports, tags, geo, points of interest, identity, profiles, estimates."""
