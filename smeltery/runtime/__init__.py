"""What all other packages need from the cluster: sessions, shared folders and scratch space."""
