"""Search and recommendations: matching user queries and suggesting related content."""
