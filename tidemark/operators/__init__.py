"""DataFrame-to-DataFrame operators: change detection, cursors, cleaning."""
