"""Record linkage for patients, hospital stays and test names."""
