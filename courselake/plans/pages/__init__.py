"""Course page fetching, field extraction and redirect resolution."""
