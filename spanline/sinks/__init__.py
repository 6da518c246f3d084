"""Writers for the delivery file formats, with matching readers for round-trip verification."""
