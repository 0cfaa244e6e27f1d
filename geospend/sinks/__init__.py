"""Writers. Each write adds a numbered version to its target; nothing is ever overwritten."""
