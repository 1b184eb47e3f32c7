"""DataFrame-to-DataFrame analyses and transformations, parameterised by column name to work with any table."""
