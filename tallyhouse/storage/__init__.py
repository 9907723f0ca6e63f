"""Storage for warehouse tables and intermediate job results."""
