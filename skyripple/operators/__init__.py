"""DataFrame-to-DataFrame operators. They neither read nor write the user's files."""
