"""Pattern mining, graph analytics and sketch-based approximations over the normalized tables."""
