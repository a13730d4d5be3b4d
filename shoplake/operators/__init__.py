"""DataFrame-to-DataFrame operators over the layers."""
