"""Writers and versioned stores."""
