"""The per-hotel stay summary, its derived views and variants that use alternative rules."""
