"""Individual pipeline steps that run standalone, for ad hoc data exploration and debugging."""
