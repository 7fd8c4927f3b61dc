"""Jobs: parametrised compositions of operators over a warehouse."""
