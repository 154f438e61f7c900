"""DataFrame -> DataFrame transforms: cleaning, plate appearances, keys, quality."""
