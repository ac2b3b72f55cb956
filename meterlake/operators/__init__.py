"""DataFrame transformations that do not modify warehouse tables."""
