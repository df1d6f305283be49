"""Views, dashboard panels and market analyses over the warehouse."""
