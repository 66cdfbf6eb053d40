"""tidyledger package."""
