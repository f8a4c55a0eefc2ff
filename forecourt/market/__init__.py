"""Market structure: market share, concentration, fuel availability and ownership."""
