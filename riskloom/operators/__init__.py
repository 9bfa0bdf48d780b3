"""DataFrame operators that transform raw loans into training examples, and their underlying skew-safe primitives."""
