"""DataFrame operators of the band job and the analyses around it."""
