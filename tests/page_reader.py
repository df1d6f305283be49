"""Reference page parser built on Python's HTML and JSON parsers, used to verify Spark results."""

import json
import re
from decimal import ROUND_HALF_UP, Decimal
from functools import cached_property
from html.parser import HTMLParser

from wattledger.settings import CYCLES


def to_decimal(text, precision: int, scale: int) -> Decimal | None:
    """Cast to decimal(precision, scale), rounding half up. Return None if empty or on overflow."""
    if not text:
        return None
    value = Decimal(text).quantize(Decimal(10) ** -scale, ROUND_HALF_UP)
    return value if value < 10 ** (precision - scale) else None


def _expand_number_placeholders(pattern: str) -> str:
    return pattern.replace("#", r"([0-9]+(?:\.[0-9]+)?)")


def _filter_dicts(value) -> list[dict]:
    return (
        [item for item in value if isinstance(item, dict)]
        if isinstance(value, list)
        else []
    )


def _parse_amount(value, precision: int, scale: int) -> Decimal | None:
    text = f"{value:f}" if isinstance(value, Decimal) else value
    if not isinstance(text, str):
        return None
    matches = re.findall(r"\d+\.\d+|\d+", text.replace(",", ""))
    return to_decimal(matches and matches[0], precision, scale)


class Page(HTMLParser):
    """A parsed HTML page that exposes its text, vehicle specs and variants."""

    def __init__(self, html: str):
        super().__init__()
        self._pieces = [""]
        self._scripts = []
        self._is_json_ld = False
        self.feed(html)
        self.close()

    def handle_starttag(self, tag, attrs):
        self._pieces.append("")
        self._is_json_ld = tag == "script" and ("type", "application/ld+json") in attrs

    def handle_endtag(self, tag):
        self._pieces.append("")

    handle_comment = handle_decl = handle_endtag

    def handle_data(self, data):
        if not self.cdata_elem:
            self._pieces[-1] += data
        elif self._is_json_ld:
            self._scripts.append(data)

    @cached_property
    def text(self) -> str:
        return "\n".join(filter(None, map(str.strip, self._pieces)))

    def find(self, pattern: str, flags=re.IGNORECASE) -> str | None:
        return next(
            iter(re.findall(_expand_number_placeholders(pattern), self.text, flags)),
            None,
        )

    @cached_property
    def specs(self) -> dict:
        words = set(re.findall(r"\w+", self.text.upper()))
        seats = int(Decimal(self.find("Seating.{0,20}?#") or -1))
        dc_charge_kw = self.find(
            r"(?:DC(?:\s+fast)?\s*charg(?:e|ing)|CCS2?).{0,40}?#\s*kW"
        )
        return {
            "range_cycle": next((cycle for cycle in CYCLES if cycle in words), None),
            "body_type": self.find(
                r"\b(?:SUV|Sedan|Hatchback|MPV|Crossover|Pickup|Coupe)\b"
            ),
            "motor_kw": to_decimal(self.find(r"Motor.{0,40}?#\s*kW"), 10, 3),
            "dc_charge_kw": to_decimal(dc_charge_kw, 10, 3),
            "seating": seats if 0 <= seats < 2**31 else None,
            "drivetrain": self.find(r"\b[AFR4]WD\b", re.NOFLAG),
        }

    def listed_variants(self) -> list[dict]:
        nodes = [node for script in self._scripts for node in self._nodes(script)]
        variants = [
            variant
            for node in nodes
            for variant in _filter_dicts(node.get("hasVariant"))
        ]
        return self._complete("jsonld", map(self._listed, variants))

    def text_variants(self) -> list[dict]:
        pattern = _expand_number_placeholders(
            rf"#\s*kWh.{{0,80}}?#\s*km({'|'.join(CYCLES)})?"
        )
        pair_variants = [
            self._measured(f"Variant {index + 1}", *groups)
            for index, groups in enumerate(
                re.findall(pattern, self.text, re.IGNORECASE)
            )
        ]
        battery_and_range = self.find(r"Battery.{0,40}?#\s*kWh"), self.find(
            "Claimed range.{0,40}?#"
        )
        fallback_variants = [self._measured("Model", *battery_and_range)]
        return self._complete("pairs", pair_variants) or self._complete(
            "shell", fallback_variants
        )

    def variants(self) -> list[dict]:
        return self.listed_variants() or self.text_variants()

    def _complete(self, tier: str, variants) -> list[dict]:
        defaults = {**self.specs, "tier": tier, "price_npr": None}
        return [
            {**defaults, **variant, "position": position}
            for position, variant in enumerate(variants, 1)
        ]

    @staticmethod
    def _measured(name, battery_kwh, range_km, cycle="") -> dict:
        measures = {
            "battery_kwh": to_decimal(battery_kwh, 10, 3),
            "range_km": to_decimal(range_km, 10, 2),
        }
        return {
            "variant_name": name,
            **measures,
            **({"range_cycle": cycle.upper()} if cycle else {}),
        }

    @staticmethod
    def _nodes(script: str) -> list[dict]:
        try:
            document = json.loads(
                script, parse_float=Decimal, parse_int=Decimal, parse_constant=int
            )
        except ValueError:
            return []
        return _filter_dicts(document) + _filter_dicts([document])

    @staticmethod
    def _listed(variant: dict) -> dict:
        match variant.get("offers"):
            case {"price": price} | [{"price": price}, *_]:
                pass
            case _:
                price = None
        properties = {
            keyword: entry.get("value")
            for entry in _filter_dicts(variant.get("additionalProperty"))
            for keyword in ("battery", "range")
            if isinstance(entry.get("name"), str) and keyword in entry["name"].lower()
        }
        name = variant.get("name")
        return {
            "variant_name": name if name and isinstance(name, str) else "Standard",
            "price_npr": _parse_amount(price, 14, 2),
            "battery_kwh": _parse_amount(properties.get("battery"), 10, 3),
            "range_km": _parse_amount(properties.get("range"), 10, 2),
        }
