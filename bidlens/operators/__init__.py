"""DataFrame-in, DataFrame-out operators: funnels, counts, app names, identities, tags, profiles, graph, locations, quality, sketches."""
