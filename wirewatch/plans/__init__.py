"""Job plans composed from the operators: collection, reports, analytics."""
