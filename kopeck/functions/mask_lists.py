"""Built-in payment-purpose masks used to compute CarsAmt and FoodAmt."""

from collections.abc import Iterable

# Vehicles and car brands. Several brands mix Latin letters with Cyrillic homoglyphs: do not retype them.
CAR_MASKS = (
    "%а/м%",
    "%ам%",
    "%автомобиль %",
    "%автомобили %",
    "%транспорт%",
    "%трансп%средс%",
    "%легков%",
    "%тягач%",
    "%вин%",
    "%vin%",
    "%viн:%",
    "%fоrd%",
    "%форд%",
    "%кiа%",
    "%кия%",
    "%киа%%мiтsuвisнi%",
    "%мицубиси%",
    "%нissан%",
    "%ниссан%",
    "%sсанiа%",
    "%вмw%",
    "%бмв%",
    "%аudi%",
    "%ауди%",
    "%jеер%",
    "%джип%",
    "%vоlvо%",
    "%вольво%",
    "%тоyота%",
    "%тойота%",
    "%тоиота%",
    "%нyuнdаi%",
    "%хендай%",
    "%rенаulт%",
    "%рено%",
    "%реugеот%",
    "%пежо%",
    "%lаdа%",
    "%лада%",
    "%dатsuн%",
    "%додж%",
    "%меrсеdеs%",
    "%мерседес%",
    "%vоlкswаgен%",
    "%фольксваген%",
    "%sкоdа%",
    "%шкода%",
    "%самосвал%",
    "%rover%",
    "%ровер%",
)

# Food and farm produce.
FOOD_MASKS = (
    "%сою%",
    "%соя%",
    "%зерно%",
    "%кукуруз%",
    "%масло%",
    "%молок%",
    "%молоч%",
    "%мясн%",
    "%мясо%",
    "%овощ%",
    "%подсолн%",
    "%пшениц%",
    "%рис%",
    "%с/х%прод%",
    "%с/х%товар%",
    "%сх%прод%",
    "%сх%товар%",
    "%сахар%",
    "%сельск%прод%",
    "%сельск%товар%",
    "%сельхоз%прод%",
    "%сельхоз%товар%",
    "%семен%",
    "%семечк%",
    "%сено%%",
    "%%соев%",
    "%фрукт%",
    "%яиц%",
    "%ячмен%",
    "%картоф%",
    "%томат%",
    "%говя%",
    "%свин%",
    "%курин%",
    "%куриц%",
    "%рыб%",
    "%алко%",
    "%чаи%",
    "%кофе%",
    "%чипс%",
    "%напит%",
    "%бакале%",
    "%конфет%",
    "%колбас%",
    "%морож%",
    "%с/м%",
    "%см%",
    "%консерв%",
    "%пищев%",
    "%питан%",
    "%сыр%",
    "%макарон%",
    "%лосос%",
    "%треск%",
    "%саир%",
    "%филе%",
    "%хек%",
    "%хлеб%",
    "%какао%",
    "%кондитер%",
    "%пиво%",
    "%ликер%",
)

# Four masks above are abbreviations missing a backslash, and one concatenates two brands.
# Published figures depend on the uncorrected lists, so the corrections are opt-in.
_MASK_CORRECTIONS = {
    "%ам%": (r"%а\м%",),
    "%сх%прод%": (r"%с\х%прод%",),
    "%сх%товар%": (r"%с\х%товар%",),
    "%см%": (r"%с\м%",),
    "%киа%%мiтsuвisнi%": ("%киа%", "%мiтsuвisнi%"),
}


def repair_masks(masks: Iterable[str]) -> tuple[str, ...]:
    """Return ``masks`` with the known typos in the built-in lists corrected."""
    return tuple(
        corrected
        for mask in masks
        for corrected in _MASK_CORRECTIONS.get(mask, (mask,))
    )
