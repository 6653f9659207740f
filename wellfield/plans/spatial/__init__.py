"""Area statistics and spatial relationships among objects and municipalities."""
