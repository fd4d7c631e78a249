"""Analytics jobs of the board-game service, built from gridseq operators."""
