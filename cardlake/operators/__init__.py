"""DataFrame-to-DataFrame transforms: layers, reports, profiles and checks."""
