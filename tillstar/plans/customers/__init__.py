"""Customer analytics: profiles, retention and purchase predictions."""
