"""Published documents: snapshot, profiles, series and boundaries."""
