"""Layer transforms, marts and run functions composed from the operators."""
